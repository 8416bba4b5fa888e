SELECT dataset,
       count(*) FILTER (WHERE len(fields) <= width) AS lines_written,
       count(*) FILTER (WHERE len(fields) > width) AS lines_rejected
FROM (VALUES ('ratings', 4), ('movies', 3), ('users', 5)) AS files(dataset, width) LEFT JOIN dat_fields USING (dataset)
GROUP BY dataset
