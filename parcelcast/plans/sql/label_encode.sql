WITH seen AS (
    SELECT list_sort(list(DISTINCT coalesce(propertycountylandusecode, '0'))) AS land_uses,
           list_sort(list(DISTINCT coalesce(propertyzoningdesc, '0'))) AS zonings,
           list_sort(list(DISTINCT coalesce(taxdelinquencyflag, '0'))) AS flags
    FROM labelled_sales
    WHERE batch = 2016
)
SELECT parcelid,
       coalesce(list_position(land_uses, coalesce(propertycountylandusecode, '0')) - 1, len(land_uses))::INT AS propertycountylandusecode,
       coalesce(list_position(zonings, coalesce(propertyzoningdesc, '0')) - 1, len(zonings))::INT AS propertyzoningdesc,
       coalesce(list_position(flags, coalesce(taxdelinquencyflag, '0')) - 1, len(flags))::INT AS taxdelinquencyflag
FROM listed_parcels, seen
WHERE snapshot = 2016
