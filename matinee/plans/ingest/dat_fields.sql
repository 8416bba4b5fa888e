WITH decoded AS (
    SELECT dataset,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], '') AS line
    FROM dat_lines
    WHERE octet_length(raw_line) > 0
)
SELECT dataset, [nullif(field, '') FOR field IN string_split(line, '::')] AS fields
FROM decoded
