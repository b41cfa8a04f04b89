WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1),
uf AS (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS unit_count,
         bool_or(coalesce(upper(regexp_replace(VEH_HNR_FL, '^\s+|\s+$', '', 'g')) = 'Y', false)) AS hnr,
         bool_or(coalesce(strpos(upper(CONTRIB_FACTR_1_ID), 'ALCOHOL') > 0, false)
                 OR coalesce(strpos(upper(CONTRIB_FACTR_2_ID), 'ALCOHOL') > 0, false)) AS alc,
         bool_or(coalesce(strpos(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE') > 0, false)) AS moto
  FROM units GROUP BY CRASH_ID
), pf AS (
  SELECT CRASH_ID, count(*) AS person_count FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person) GROUP BY 1
), cf AS (
  SELECT CRASH_ID, sum(CASE WHEN DEATH_CNT >= 0 THEN DEATH_CNT END) AS d,
         sum(CASE WHEN TOT_INJRY_CNT >= 0 THEN TOT_INJRY_CNT END) AS i FROM cu GROUP BY 1
), ch AS (
  SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY 1
)
SELECT c.CRASH_ID, c.CRASH_TS, c.CNTY_ID,
       CAST(coalesce(uf.unit_count, 0) AS BIGINT) AS unit_count,
       CAST(coalesce(pf.person_count, 0) AS BIGINT) AS person_count,
       CAST(coalesce(cf.d, 0) AS BIGINT) AS death_count,
       CAST(coalesce(cf.i, 0) AS BIGINT) AS injury_count,
       CAST(coalesce(ch.n, 0) AS BIGINT) AS charge_count,
       coalesce(uf.hnr, false) AS has_hit_and_run,
       coalesce(uf.alc, false) AS has_alcohol,
       coalesce(uf.moto, false) AS has_motorcycle
FROM crashes c
LEFT JOIN uf ON c.CRASH_ID = uf.CRASH_ID
LEFT JOIN pf ON c.CRASH_ID = pf.CRASH_ID
LEFT JOIN cf ON c.CRASH_ID = cf.CRASH_ID
LEFT JOIN ch ON c.CRASH_ID = ch.CRASH_ID
