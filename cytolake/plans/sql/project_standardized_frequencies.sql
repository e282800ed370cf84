SELECT sample_id, population, project_name, sample_type, hundredths / 100 AS percentage,
       if(min(hundredths) OVER peers < max(hundredths) OVER peers,
          (hundredths - avg(hundredths) OVER peers) / stddev_samp(hundredths) OVER peers, NULL) AS z_score,
       cume_dist() OVER (peers ORDER BY hundredths) AS percentile
FROM placed_cells
WHERE hundredths IS NOT NULL
WINDOW peers AS (PARTITION BY project_name, sample_type, population)
