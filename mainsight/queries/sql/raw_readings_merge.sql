-- Raw readings with the first and last booking day of their facts.
-- Uses: usable_facts
SELECT network_id, signal_name, ts,
       if(min(reading) = max(reading), min(reading), avg(reading)) AS reading,
       count(*) AS n_facts, min(date_key)::DATE AS first_load, max(date_key)::DATE AS last_load
FROM usable_facts
GROUP BY ALL
