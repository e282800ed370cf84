SELECT make_timestamp(epoch_us(measured_at))::DATE AS measured_day, project_id, count(*) AS row_count,
       count(*) FILTER (NOT loadable) AS rejected_rows,
       count(*) FILTER (loadable AND list_count([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]) < 5)
           AS incomplete_rows,
       count(*) FILTER ((epoch_us(received_at) - epoch_us(measured_at)) / 3600e6 > 168) AS late_rows
FROM typed_lines
GROUP BY measured_day, project_id
