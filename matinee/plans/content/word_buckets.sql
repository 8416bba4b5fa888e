-- MurmurHash3 (x86, 32 bits, seed 42) of each ASCII word. The numbers are that algorithm's constants.
WITH chunked AS (
    SELECT term,
           [list_sum([ascii(chunk[i])::UBIGINT << (8 * i - 8)::UBIGINT FOR i IN range(1, len(chunk) + 1)])
            FOR chunk IN regexp_extract_all(term, '.{1,4}')] AS chunks
    FROM (SELECT term FROM content_words UNION SELECT term FROM delivered_words)
), scrambled AS (
    SELECT term,
           [((k << 15) | (k >> 17)) * 461845907 % 4294967296
            FOR k IN [chunk * 3432918353 % 4294967296 FOR chunk IN chunks]] AS keys
    FROM chunked
), folded AS (
    SELECT term,
           list_reduce(list_prepend(42, keys[:len(term) // 4]),
                       lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296) AS body,
           xor(xor(body, if(len(term) % 4 = 0, 0, keys[-1])), len(term)) AS h0
    FROM scrambled
), mixed AS (
    SELECT term, xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1, xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2
    FROM folded
)
SELECT term, (xor(h2, h2 >> 16) % 262144)::INT AS bucket FROM mixed
