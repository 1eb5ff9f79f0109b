SELECT snapshot, parcelid,
       living_area_prop, value_ratio, value_prop, per_price, landperprice, structtax_ratio, landtax_ratio
FROM filled_by_statistics
