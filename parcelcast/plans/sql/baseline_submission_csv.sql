SELECT parcelid, row_number() OVER (ORDER BY file_pos) AS line_no,
       parcelid || ',' || string_agg(forecast, ',' ORDER BY period) AS line_text
FROM baseline_forecasts JOIN scoring_template USING (parcelid)
GROUP BY parcelid, file_pos
