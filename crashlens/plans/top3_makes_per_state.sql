WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_LIC_STATE_ID DESC NULLS LAST, VEH_MAKE_ID DESC NULLS LAST) = 1),
g AS (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS units FROM cu
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY units DESC) AS INTEGER) AS rank FROM g
)
SELECT * FROM r WHERE rank <= 3
