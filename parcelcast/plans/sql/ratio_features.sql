SELECT snapshot, parcelid,
       living_area_prop, value_ratio, value_prop, per_price, landperprice, structtax_ratio, landtax_ratio,
       latitude + longitude AS location, bedroomcnt + bathroomcnt AS allroomcnt
FROM with_ratios
