-- The facts of listed tags in a range of booking dates.
-- Uses: configured_facts
SELECT * FROM configured_facts WHERE date_key <= TIMESTAMP '2022-07-03'
