SELECT source_row, kepid, planets_in_system, if(planets_in_system > 1, 1, 0) AS is_multi_planet_system
FROM koi_catalog
LEFT JOIN (SELECT kepid, count(DISTINCT kepoi_name) AS planets_in_system FROM koi_catalog GROUP BY kepid) USING (kepid)
