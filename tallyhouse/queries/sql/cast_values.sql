WITH prefixed AS (
    SELECT id, value, stripped(value) AS text, regexp_extract(value, '^[ \t-\r]*([-+.0-9eE]*)', 1) AS head
    FROM wh_measure
), tried AS (
    SELECT *, [as_number(prefix) FOR prefix IN [head[:n] FOR n IN range(length(head), 0, -1)]] AS readings
    FROM prefixed
)
SELECT id, if(regexp_full_match(text, '[+-]?\d+'), TRY_CAST(text AS BIGINT), NULL) AS as_int,
       as_number(value) AS as_float,
       if(value IS NULL, NULL, coalesce([x FOR x IN readings IF x IS NOT NULL][1], 0)) AS as_real,
       coalesce(value, 'Not Available') AS filled
FROM tried
