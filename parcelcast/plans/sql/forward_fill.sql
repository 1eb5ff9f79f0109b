SELECT snapshot, parcelid, latitude, longitude, regionidcounty, regionidcity, regionidneighborhood
FROM filled_in_order
