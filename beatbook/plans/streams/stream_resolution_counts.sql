SELECT *, count(*) AS incidents
FROM (SELECT tidy(pd_district) AS pd_district, tidy(resolution) AS resolution FROM latest_messages WHERE kind <> 'void')
GROUP BY ALL
