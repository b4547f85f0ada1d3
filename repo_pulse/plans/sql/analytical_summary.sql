SELECT *
FROM kpi_series
QUALIFY rank() OVER (PARTITION BY kpi ORDER BY period DESC) <= if(kpi = 'concentration', 8, 6)
