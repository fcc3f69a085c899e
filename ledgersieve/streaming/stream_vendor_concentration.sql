-- The concentration of the awards' newest states.
WITH bronze_awards AS ${newest_actions}
SELECT * EXCLUDE (rank) FROM ${vendor_concentration_audit}
