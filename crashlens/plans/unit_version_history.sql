WITH r AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT r.*,
       CAST((SELECT count(DISTINCT e.LOAD_TS) FROM r e
             WHERE e.CRASH_ID = r.CRASH_ID AND e.UNIT_NBR = r.UNIT_NBR AND e.LOAD_TS <= r.LOAD_TS) AS INTEGER) AS version,
       (SELECT min(e.LOAD_TS) FROM r e
        WHERE e.CRASH_ID = r.CRASH_ID AND e.UNIT_NBR = r.UNIT_NBR AND e.LOAD_TS > r.LOAD_TS) AS valid_to
FROM r
