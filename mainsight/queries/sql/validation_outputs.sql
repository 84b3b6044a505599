-- Codes and balances in one long table.
-- Uses: quality_codes, flow_balance
SELECT 'validation' AS output_name, network_id, signal_name AS series_name, ts, code,
       NULL::DOUBLE AS consumption
FROM quality_codes
UNION ALL
SELECT 'balance', network_id, area_name, ts, NULL, consumption FROM flow_balance
