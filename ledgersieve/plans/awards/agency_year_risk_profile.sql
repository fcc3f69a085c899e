-- The three award tests per sub-agency and fiscal year.
WITH awards AS (
    SELECT *, year(start_date_parsed + INTERVAL 3 MONTH)::INTEGER AS fiscal_year
    FROM ${silver_awards_build}
), recipients AS (
    SELECT
        awarding_sub_agency, fiscal_year, recipient_name_clean,
        count(*) AS size,
        sum(award_amount) AS spend,
        sum(award_amount) FILTER (month(start_date_parsed) = 9) AS september
    FROM awards
    WHERE fiscal_year IS NOT NULL
    GROUP BY ALL
), profiles AS (
    SELECT
        awarding_sub_agency, fiscal_year,
        sum(size)::BIGINT AS award_count,
        sum(spend)::DECIMAL(28, 2) AS whole,
        count(*) AS recipient_count,
        sum(spend) FILTER (is_top) AS top,
        coalesce(sum(september), 0) AS september
    FROM (
        SELECT
            *,
            row_number() OVER (profile ORDER BY spend DESC)
                <= greatest(1, count(*) OVER profile // 20) AS is_top
        FROM recipients
        WINDOW profile AS (PARTITION BY awarding_sub_agency, fiscal_year))
    GROUP BY ALL
), flagged AS ${flagged_awards}
SELECT
    awarding_sub_agency, fiscal_year, award_count, whole AS total_spend, recipient_count,
    (SELECT ${rounded_percent} FROM (SELECT top AS part)) AS top_share_pct,
    (SELECT ${rounded_percent} FROM (SELECT september AS part)) AS year_end_share_pct,
    (SELECT count(*) FROM flagged f
        WHERE f.awarding_sub_agency IS NOT DISTINCT FROM p.awarding_sub_agency
            AND f.fiscal_year = p.fiscal_year) AS duplicate_count
FROM profiles p
