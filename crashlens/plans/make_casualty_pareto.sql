WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_MAKE_ID DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1),
m AS (
  SELECT VEH_MAKE_ID,
         CAST(sum(coalesce(CASE WHEN TOT_INJRY_CNT >= 0 THEN TOT_INJRY_CNT END, 0)
                + coalesce(CASE WHEN DEATH_CNT >= 0 THEN DEATH_CNT END, 0)) AS BIGINT) AS casualties
  FROM cu WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA' GROUP BY 1
)
SELECT VEH_MAKE_ID, casualties,
       CAST(row_number() OVER (ORDER BY casualties DESC, VEH_MAKE_ID ASC) AS INTEGER) AS rank,
       CASE WHEN sum(casualties) OVER () <> 0 THEN
         sum(casualties) OVER (ORDER BY casualties DESC, VEH_MAKE_ID ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(casualties) OVER () END AS cumulative_share
FROM m
