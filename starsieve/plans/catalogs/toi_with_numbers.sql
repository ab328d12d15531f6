-- The toi rows with their numeric text read as numbers.
SELECT * FROM (SELECT * EXCLUDE (pl_orbper, pl_rade, st_teff) FROM toi_catalog) JOIN (
    SELECT source_row,
           try_cast(regexp_extract(
               COLUMNS('^(pl_orbper|pl_rade|st_teff)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
           ) AS DOUBLE)
    FROM toi_catalog
) USING (source_row)
