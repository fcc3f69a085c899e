-- The fifteen largest recipients.
SELECT rank, recipient_name_clean, total_spend, award_count, pct_of_total_spend
FROM ${vendor_concentration_audit}
WHERE rank <= 15
