-- The vendor records that share a cleaned name.
WITH named AS (
    SELECT *, ${cleaned_recipient_name} AS entity_name, is_high_risk_flag IS TRUE AS is_risky
    FROM (SELECT *, vendor_name AS recipient_name FROM dim_vendor)
)
SELECT
    vendor_id, vendor_name, entity_name,
    min(vendor_id) OVER firm AS first_vendor_id,
    count(*) OVER firm AS record_count,
    bool_or(is_risky) OVER firm AND NOT is_risky AS evades_risk_flag
FROM named
WHERE entity_name <> ''
WINDOW firm AS (PARTITION BY entity_name)
QUALIFY record_count > 1
