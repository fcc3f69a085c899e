-- The vendor master with standardised names.
SELECT
    *,
    regexp_replace(trim(upper(replace(vendor_name, 'ß', 'SS')), ' '), '[.,]', '', 'g')
        AS vendor_name_clean
FROM dim_vendor
