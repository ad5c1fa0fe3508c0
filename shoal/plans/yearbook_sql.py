"""DuckDB statements of what the yearbook and sensor-matching jobs compute."""

from shoal.plans.catch_sql import TOWS, WEIGHED
from shoal.plans.sample_sql import SENSOR_DEPTH_PROFILE_SQL

#: Records whose source is the one used for their fishery and date.
TRUSTED = """(source = 'trawl_log' AND fid = 1 OR fid BETWEEN 2 AND 5
              AND source = CASE WHEN date >= DATE '2006-04-01' THEN 'harvest_log' ELSE 'dockside' END)"""

FISHERY_YEAR_REPORT_SQL = f"""
WITH {WEIGHED},
c AS (SELECT *, year(date)::INT AS year, replace(vessel, chr(160), ' ') AS v FROM cur WHERE fid IS NOT NULL),
hours AS (SELECT year, fid, sum(m) / 60 AS hours FROM (
            SELECT year, fid, event_id, max(effort_min) FILTER (effort_min > 0 AND effort_min <= 1440) AS m
            FROM c WHERE source LIKE '%log' AND event_id IS NOT NULL GROUP BY ALL) GROUP BY ALL),
effort AS (SELECT year, fid, count(DISTINCT strip_accents(lower(trim(v)))) AS vessels, count(DISTINCT trip_id) AS trips,
                  count(DISTINCT event_id) AS events FROM c WHERE source LIKE '%log' GROUP BY ALL),
spp AS (SELECT year, fid, s, sum(l) / 1000 AS l, sum(d) / 1000 AS d FROM c WHERE {TRUSTED} GROUP BY ALL),
top AS (SELECT year, fid, s AS top_spp, l AS top_l FROM spp WHERE l > 0
        QUALIFY row_number() OVER (PARTITION BY year, fid ORDER BY round(l, 6) DESC, s) = 1),
catch AS (SELECT year, fid, sum(l) AS landed_t, sum(d) AS discard_t FROM spp GROUP BY ALL)
SELECT year, fid, coalesce(vessels, 0) AS vessels, coalesce(trips, 0) AS trips, coalesce(events, 0) AS events, coalesce(hours, 0) AS hours,
       coalesce(landed_t, 0) AS landed_t, coalesce(discard_t, 0) AS discard_t, top_spp, top_l / landed_t AS top_share
FROM effort FULL JOIN catch USING (year, fid) LEFT JOIN hours USING (year, fid) LEFT JOIN top USING (year, fid)"""

#: Every year end's current records are worked out anew.
CATCH_REVISIONS_SQL = f"""
WITH years AS (SELECT unnest(range(min(year(date)), max(year(entered_ts)) + 1))::INT AS known_by FROM catch_records),
state AS (SELECT known_by, r.* FROM years JOIN catch_records r ON year(entered_ts) <= known_by
          QUALIFY row_number() OVER (PARTITION BY known_by, record_id ORDER BY entered_ts DESC) = 1),
sums AS (SELECT CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END AS spp, year(date)::INT AS year, known_by,
                count(*) AS records, sum(coalesce(landed, 0) / CASE WHEN lower(trim(unit)) = 'lb' THEN 2204.59 ELSE 1000 END) AS landed_t,
                sum(coalesce(discard, 0) / CASE WHEN lower(trim(unit)) = 'lb' THEN 2204.59 ELSE 1000 END) AS discard_t
         FROM state WHERE known_by >= year(date) AND {TRUSTED} GROUP BY ALL)
SELECT spp, year, known_by, coalesce(records, 0) AS records, coalesce(landed_t, 0) AS landed_t, coalesce(discard_t, 0) AS discard_t,
       coalesce(landed_t, 0) / nullif(last_value(coalesce(landed_t, 0)) OVER (
         PARTITION BY spp, year ORDER BY known_by ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS final_share
FROM (SELECT DISTINCT spp, year FROM sums) JOIN years ON known_by >= year LEFT JOIN sums USING (spp, year, known_by)"""

#: Every event is compared with all readings of its area and depth zone.
TRAWL_EVENT_TEMPERATURE_SQL = f"""
WITH {TOWS},
profile AS ({SENSOR_DEPTH_PROFILE_SQL}),
reading AS (SELECT p.event_id AS sensor_event_id, ceil(depth_bin / 50) AS zone, any_value(t.major) AS major, any_value(t.date) AS day,
                   avg(temperature) AS temperature, avg(salinity) AS salinity, avg(oxygen) AS oxygen
            FROM profile p JOIN (SELECT DISTINCT event_id, date, major FROM survey_sets) t USING (event_id)
            GROUP BY 1, 2 HAVING avg(temperature) IS NOT NULL)
SELECT event_id, sensor_event_id, abs(date_diff('day', date, day))::INT AS days_apart, temperature, salinity, oxygen
FROM tow LEFT JOIN reading r ON r.major = tow.major AND zone = ceil(depth / 50)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY abs(date_diff('day', date, day)), day, sensor_event_id) = 1"""
