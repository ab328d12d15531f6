WITH cells AS (
    -- include: table_cells
), series AS (
    SELECT column_name AS series, try_cast(cell AS DOUBLE) AS x
    FROM cells WHERE table_name = 'k2_catalog' AND kind = 'DOUBLE'
    UNION ALL
    SELECT 'log10_pl_orbper', if(pl_orbper > 0, log10(pl_orbper), NULL) FROM k2_catalog
), observations AS (
    SELECT *, 30 AS bins FROM series WHERE isfinite(x)
)
SELECT * FROM (
    -- include: equal_width_bins
)
