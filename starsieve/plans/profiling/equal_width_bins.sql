-- The histogram of each series in `observations`, empty bins included.
WITH spans AS (
    SELECT series, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM observations GROUP BY ALL
), placed AS (
    SELECT series, least(floor((x - lo) / (hi - lo) * bins), bins - 1)::INT AS bin_no, x
    FROM observations JOIN spans USING (series, bins)
)
SELECT series, bin_no, lo + (hi - lo) * bin_no / bins AS lower_edge,
       lo + (hi - lo) * (bin_no + 1) / bins AS upper_edge, count(x) AS row_count
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM spans) LEFT JOIN placed USING (series, bin_no)
GROUP BY ALL
