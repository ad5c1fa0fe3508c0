"""DuckDB statements of what the catch jobs compute, over views named after the
tables and with the jobs' default parameters."""

#: Current catch records with zero-padded species code ``s`` and kg landed ``l``, discarded ``d`` and both ``c``.
WEIGHED = """
cur AS (
  SELECT *, CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END AS s,
         CASE WHEN lower(trim(unit)) = 'lb' THEN 2.20459 ELSE 1 END AS per_kg,
         coalesce(landed / per_kg, 0) AS l, coalesce(discard / per_kg, 0) AS d, l + d AS c
  FROM catch_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY entered_ts DESC) = 1),
sp AS (SELECT * REPLACE (CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END AS spp)
       FROM species_list)"""

#: Trawl events with their catch of species 417.
TOWS = WEIGHED + """,
area AS (SELECT event_id, major FROM cur WHERE source = 'trawl_log' GROUP BY event_id, major
         QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, major) = 1),
tow AS (
  SELECT event_id, min(trip_id) AS trip_id, min(lower(trim(vessel))) AS vessel, min(date) AS date, any_value(area.major) AS major,
         avg(x) AS x, avg(y) AS y, avg(depth) FILTER (depth NOT IN (0, 9999)) AS depth, max(effort_min) AS effort_min,
         coalesce(sum(c) FILTER (s = '417'), 0) AS catch_kg
  FROM cur JOIN area USING (event_id) WHERE source = 'trawl_log' GROUP BY event_id)"""

CATCH_EFFORT_PER_TOW_SQL = f"""
WITH {TOWS}
SELECT *, CASE WHEN effort_min <> 0 THEN catch_kg / (effort_min / 60) END AS cpue FROM tow"""

FISHING_DEPTH_PROFILE_SQL = f"""
WITH {TOWS},
b AS (SELECT ceil(depth / 25) * 25 AS bin, count(*) AS events, sum(coalesce(effort_min, 0)) / 60 AS effort_h,
             sum(catch_kg) / 1000 AS catch_t FROM tow WHERE depth IS NOT NULL GROUP BY 1)
SELECT *, sum(catch_t) OVER (ORDER BY bin) / nullif(sum(catch_t) OVER (), 0) AS cum_share FROM b"""

CONCURRENT_SPECIES_SQL = f"""
WITH {WEIGHED},
t AS (SELECT s, sum(l) / 1000 AS landed_t, sum(d) / 1000 AS discard_t, sum(c) AS c FROM cur
      WHERE source <> 'survey' AND depth BETWEEN 150 AND 435 AND gear = 1 GROUP BY s)
SELECT (row_number() OVER (ORDER BY c DESC, s))::INT AS rank, s AS spp, name, landed_t, discard_t,
       c / sum(c) OVER () * 100 AS pct
FROM t LEFT JOIN sp ON s = spp QUALIFY rank <= 20"""

DOMINANT_SPECIES_SQL = f"""
WITH {WEIGHED},
t AS (SELECT year(date)::INT AS year, ceil((dayofyear(date) - 0.5) / 91.5)::INT AS period, major, gear, s AS spp, sum(c) / 1000 AS catch_t
      FROM cur WHERE source <> 'survey' GROUP BY 1, 2, 3, 4, 5)
SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY year, period, major, gear ORDER BY round(catch_t, 9) DESC, spp) = 1"""

COOCCURRING_CATCH_SQL = f"""
WITH {WEIGHED}
SELECT s AS spp, any_value(name) AS name, count(DISTINCT event_id) AS events, sum(l) / 1000 AS landed_t, sum(d) / 1000 AS discard_t
FROM cur LEFT JOIN sp ON s = sp.spp
WHERE event_id IN (SELECT event_id FROM cur WHERE s = '417' AND (l > 0 OR d > 0)) GROUP BY s"""

BYCATCH_BY_GROUP_SQL = f"""
WITH {WEIGHED}, r AS (SELECT * FROM cur WHERE event_id IS NOT NULL AND depth BETWEEN 0 AND 1200)
SELECT source, year(date)::INT AS year,
       CASE WHEN s = '417' THEN 'target' WHEN rockfish THEN 'rockfish' WHEN flatfish THEN 'flatfish'
            WHEN fish THEN 'other_fish' ELSE 'invertebrate' END AS spp_group, sum(c) / 1000 AS catch_t
FROM r JOIN sp ON s = sp.spp
WHERE source = 'survey' OR event_id IN (SELECT event_id FROM r WHERE s = '417') GROUP BY ALL"""

MONTHLY_CATCH_SERIES_SQL = f"""
WITH {WEIGHED},
r AS (SELECT fid, date_trunc('month', date)::DATE AS m, c FROM cur WHERE s = '417' AND fid IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM r)
SELECT f.fid, strftime(months.m, '%Y-%m') AS month, coalesce(sum(c), 0) / 1000 AS catch_t
FROM (SELECT DISTINCT fid FROM r) f CROSS JOIN months LEFT JOIN r ON r.fid = f.fid AND r.m = months.m GROUP BY ALL"""

TOP_LOCALITIES_SQL = f"""
WITH {WEIGHED},
t AS (SELECT coalesce(major, 0) AS major, coalesce(minor, 0) AS minor, coalesce(locality, 0) AS locality, sum(c) / 1000 AS catch_t
      FROM cur WHERE s = '417' AND source <> 'survey' GROUP BY 1, 2, 3 HAVING sum(c) > 0)
SELECT (row_number() OVER o)::INT AS rank, *, sum(catch_t) OVER (o ROWS UNBOUNDED PRECEDING) / sum(catch_t) OVER () AS cum_share
FROM t WINDOW o AS (ORDER BY round(catch_t, 12) DESC, major, minor, locality) QUALIFY cum_share <= 0.95"""

AREA_SHARE_OF_DISTRICT_SQL = f"""
WITH {WEIGHED},
t AS (SELECT year(date)::INT AS year, major, coalesce(minor, 0) AS minor, sum(c) / 1000 AS catch_t
      FROM cur WHERE s = '417' GROUP BY 1, 2, 3)
SELECT *, catch_t / nullif(sum(catch_t) OVER (PARTITION BY year, major), 0) AS share FROM t"""

TRIP_SECTORS_SQL = """
SELECT trip_id, min(fid) AS fid, string_agg(DISTINCT name, ' + ' ORDER BY name) AS sectors
FROM (SELECT *, list_aggregate(list_transform(string_split(lower(sector), ' '), lambda w: upper(w[1]) || w[2:]),
                               'string_agg', ' ') AS name FROM catch_records) GROUP BY trip_id"""

MERGED_CATCH_TABLES_SQL = f"""
WITH {WEIGHED}
SELECT (year(date) - (month(date) < 4)::INT)::INT AS fishing_year, fid, major, sum(c) / 1000 AS catch_t
FROM cur WHERE s = '417' AND (source = 'trawl_log' AND fid = 1
  OR fid BETWEEN 2 AND 5 AND source = CASE WHEN date >= DATE '2006-04-01' THEN 'harvest_log' ELSE 'dockside' END)
GROUP BY GROUPING SETS ((fishing_year, fid, major), (fishing_year, fid), (fishing_year))"""

EXCLUDE_SEAMOUNT_ZONES_SQL = f"""
WITH {WEIGHED}
SELECT year(date)::INT AS year, count(*) AS removed, sum(c) / 1000 AS removed_t
FROM cur WHERE s = '417' AND (major, minor, locality) IN ((5, 50, 1), (6, 60, 3)) GROUP BY 1"""

CATCH_MEASURES_LONG_SQL = f"""
WITH {WEIGHED}
SELECT record_id, measure, value FROM (
  SELECT record_id, landed, discard, landed_pcs::DOUBLE AS landed_pcs, discard_pcs::DOUBLE AS discard_pcs FROM cur)
UNPIVOT (value FOR measure IN (landed, discard, landed_pcs, discard_pcs))"""

ASSIGN_SLIP_FISHERY_SQL = f"""
WITH {WEIGHED},
t AS (SELECT trip_id, s, min(gear) AS gear, sum(l) AS l FROM cur WHERE source = 'dockside' GROUP BY trip_id, s
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY round(sum(l), 6) DESC, s) = 1)
SELECT trip_id, s AS top_spp, CASE WHEN gear IN (1, 6) THEN 1 WHEN rockfish THEN 5 WHEN flatfish THEN 2 WHEN fish THEN 4 ELSE 0 END AS fishery
FROM t LEFT JOIN sp ON s = spp"""

GEAR_TERNARY_SHARES_SQL = f"""
WITH {WEIGHED},
t AS (SELECT major, sum(c) FILTER (gear IN (1, 6)) AS a, sum(c) FILTER (gear IN (4, 5, 8)) AS b, sum(c) FILTER (gear = 2) AS e
      FROM cur WHERE s = '417' AND source <> 'survey' GROUP BY major),
p AS (SELECT major, coalesce(a, 0) AS a, coalesce(b, 0) AS b, coalesce(e, 0) AS e, coalesce(a, 0) + coalesce(b, 0) + coalesce(e, 0) AS n FROM t)
SELECT major, a / n AS p_trawl, b / n AS p_hook, e / n AS p_trap, (b + e / 2) / n AS tx, sqrt(3) * e / n / 2 AS ty FROM p WHERE n > 0"""

CATCH_RATIO_BY_AREA_SQL = f"""
WITH {WEIGHED},
e AS (SELECT min(year(date) - (month(date) < 4)::INT)::INT AS fishing_year, min(major) AS major,
             sum(d) FILTER (s = '417') AS d, sum(l) FILTER (s = '417') AS l
      FROM cur WHERE source = 'trawl_log' AND event_id IS NOT NULL GROUP BY event_id HAVING count(*) FILTER (s = '417') > 0)
SELECT fishing_year, major, count(*) AS events, avg(CASE WHEN l > 0 THEN d / l ELSE (d > 0)::INT END) AS ratio
FROM e GROUP BY GROUPING SETS ((fishing_year, major), (fishing_year))"""

ASSIGN_STOCK_AREAS_SQL = """
SELECT DISTINCT major, minor, locality,
       CASE WHEN major IN (3, 4) THEN 'S1' WHEN major = 5 AND minor BETWEEN 50 AND 54 THEN 'S2A' WHEN major = 5 THEN 'S2B'
            WHEN major IN (6, 7) THEN 'S3' WHEN major IN (8, 9) THEN 'S4' ELSE 'UNK' END AS stock
FROM catch_records"""

APPORTION_UNKNOWN_AREA_SQL = f"""
WITH {WEIGHED}, r AS (SELECT * FROM cur WHERE s = '417' AND major <> 0),
w AS (SELECT major, minor, sum(l) AS w FROM r WHERE minor IS NOT NULL GROUP BY major, minor),
k AS (SELECT major, minor, sum(w) OVER (PARTITION BY major ORDER BY minor) / sum(w) OVER (PARTITION BY major) AS upto FROM w
      QUALIFY sum(w) OVER (PARTITION BY major) > 0),
u AS (SELECT record_id, major, row_number() OVER (PARTITION BY major ORDER BY record_id) AS i, count(*) OVER (PARTITION BY major) AS n
      FROM r WHERE minor IS NULL)
SELECT record_id, u.major, min(k.minor) AS minor FROM u JOIN k ON k.major = u.major AND i <= round_even(upto * n, 0) GROUP BY ALL"""

SAMPLE_EVERY_NTH_SQL = """
SELECT row_number() OVER (ORDER BY entered_ts, record_id) AS position, record_id, entered_ts FROM catch_records QUALIFY position % 10 = 0"""

SPECIES_CATCH_MATRIX_SQL = f"""
WITH {WEIGHED},
r AS (SELECT * REPLACE (coalesce(major, 0) AS major, coalesce(minor, 0) AS minor, coalesce(locality, 0) AS locality) FROM cur WHERE source <> 'survey'),
place AS (SELECT major, minor, locality, avg(x) FILTER (c > 0) AS x, avg(y) FILTER (c > 0) AS y,
                 avg(depth) FILTER (c > 0 AND depth NOT IN (0, 9999)) AS depth FROM r GROUP BY 1, 2, 3),
lead AS (SELECT s FROM r GROUP BY s ORDER BY sum(c) DESC, s LIMIT 20),
t AS (SELECT major, minor, locality, s, sum(c) / 1000 AS catch_t FROM r GROUP BY 1, 2, 3, 4)
SELECT major, minor, locality, s AS spp, coalesce(catch_t, 0) AS catch_t, x, y, depth
FROM place CROSS JOIN lead LEFT JOIN t USING (major, minor, locality, s)"""

CATCH_EVENT_EXTRACT_SQL = f"""
WITH {WEIGHED},
r AS (SELECT cur.* REPLACE (coalesce(major, 0) AS major,
               CASE WHEN l > 0 THEN l WHEN landed_pcs > 0 THEN landed_pcs * coalesce(mean_weight, 1) ELSE 0 END AS l,
               CASE WHEN d > 0 THEN d WHEN discard_pcs > 0 THEN discard_pcs * coalesce(mean_weight, 1) ELSE 0 END AS d), rockfish
      FROM cur JOIN sp ON s = sp.spp WHERE fish AND event_id IS NOT NULL),
a AS (SELECT source, trip_id, event_id, major, minor, locality, count(*) AS n FROM r GROUP BY ALL),
place AS (SELECT *, sum(n) OVER (PARTITION BY source, trip_id, event_id, major) AS in_major,
                 sum(n) OVER (PARTITION BY source, trip_id, event_id, major, minor) AS in_minor FROM a),
best AS (SELECT * FROM place QUALIFY row_number() OVER (PARTITION BY source, trip_id, event_id
           ORDER BY in_major DESC, major, in_minor DESC, minor, n DESC, locality) = 1)
SELECT source, trip_id, event_id, min(date) AS date, min(fid) AS fid, any_value(best.major) AS major, any_value(best.minor) AS minor,
       any_value(best.locality) AS locality, coalesce(sum(l) FILTER (s = '417'), 0) AS landed, coalesce(sum(d) FILTER (s = '417'), 0) AS discard,
       coalesce(sum(l) FILTER (rockfish AND s <> '417'), 0) AS orf, coalesce(sum(l) FILTER (rockfish), 0) AS trf
FROM r JOIN best USING (source, trip_id, event_id) GROUP BY source, trip_id, event_id"""

RECONSTRUCTION_RATIOS_SQL = f"""
WITH {WEIGHED},
y AS (SELECT major, fid, year(date) AS year, coalesce(sum(l) FILTER (rockfish AND s <> '417'), 0) AS orf, coalesce(sum(l) FILTER (s = '417'), 0) AS pop
      FROM cur LEFT JOIN sp ON s = sp.spp
      WHERE source <> 'survey' AND fid IS NOT NULL AND major <> 0 AND year(date) BETWEEN 1997 AND 2005 GROUP BY 1, 2, 3),
t AS (SELECT major, fid, sum(orf) AS orf, avg(least(pop / orf, 1e9)) FILTER (orf > 0 AND pop > 0) AS ratio FROM y GROUP BY major, fid)
SELECT major, fid, orf / nullif(sum(orf) OVER (PARTITION BY fid), 0) AS alpha,
       CASE WHEN fid IN (2, 4, 5) THEN orf / nullif(sum(orf) FILTER (fid IN (2, 4, 5)) OVER (PARTITION BY major), 0) END AS beta,
       CASE WHEN ratio IS NOT NULL THEN least(ratio, 1) END AS gamma FROM t"""

DEPTH_STRATIFIED_RATIO_SQL = f"""
WITH {WEIGHED},
z AS (SELECT year(date)::INT AS year, major, ceil(depth / 100) AS zone, count(*) AS n, sum(l) FILTER (s = '417') AS pop,
             sum(l) FILTER (rockfish AND s <> '417') AS orf
      FROM cur LEFT JOIN sp ON s = sp.spp WHERE source = 'trawl_log' AND depth NOT IN (0, 9999) GROUP BY 1, 2, 3)
SELECT year, major, count(*) AS zones, sum(coalesce(pop, 0) / orf * n) / sum(n) AS ratio FROM z WHERE n >= 5 AND orf > 0 GROUP BY year, major"""

DISCARD_RATES_SQL = f"""
WITH {WEIGHED},
y AS (SELECT major, fid, sum(d) FILTER (s = '417') AS d, sum(l) FILTER (s = '417' OR fid NOT IN (1, 5)) AS l
      FROM cur WHERE source IN ('trawl_log', 'harvest_log') AND fid IS NOT NULL GROUP BY major, fid, year(date))
SELECT major, fid, count(*) AS years, avg(d / l) AS delta FROM y WHERE d > 0 AND l > 0 GROUP BY major, fid"""

RUNNING_GEOMEAN_RATIO_SQL = f"""
WITH {WEIGHED},
y AS (SELECT major, year(date)::INT AS year, sum(l) FILTER (s = '417') AS pop, sum(l) FILTER (rockfish AND s <> '417') AS orf
      FROM cur LEFT JOIN sp ON s = sp.spp WHERE source <> 'survey' GROUP BY 1, 2)
SELECT major, year, pop / orf AS ratio, exp(avg(ln(pop / orf)) OVER (PARTITION BY major ORDER BY year)) AS geomean
FROM y WHERE pop > 0 AND orf > 0"""

ALLOCATE_EARLY_GEAR_SQL = """
WITH h AS (SELECT year, major, lower(trim(gear)) AS gear, nation,
                  coalesce(max(catch) FILTER (action = 'max'), 0) + coalesce(sum(catch) FILTER (action = 'add'), 0) AS c
           FROM catch_history WHERE spp = 'ORF' GROUP BY ALL),
seen AS (SELECT major, sum(c) FILTER (gear = 'trawl') AS trawl, sum(c) FILTER (gear IN ('trawl', 'hook and line')) AS known
         FROM h WHERE year IN (1951, 1952) GROUP BY major),
total AS (SELECT year, major, sum(c) AS c FROM h WHERE year BETWEEN 1918 AND 1950 GROUP BY ALL HAVING sum(c) > 0)
SELECT year, major, CASE WHEN year > 1938 AND known > 0 THEN coalesce(seen.trawl, 0) / known ELSE 0.1 END AS "lambda",
       "lambda" * c AS trawl, (1 - "lambda") * c AS line FROM total LEFT JOIN seen USING (major)"""

SPLIT_AGGREGATE_CATCH_SQL = """
WITH h AS (SELECT year, spp, nation, coalesce(max(catch) FILTER (action = 'max'), 0) + coalesce(sum(catch) FILTER (action = 'add'), 0) AS c
           FROM catch_history GROUP BY year, major, spp, nation, lower(trim(gear))),
p AS (SELECT nation, year, coalesce(sum(c) FILTER (spp = '417'), 0) AS pop, coalesce(sum(c) FILTER (spp = 'ORF'), 0) AS orf,
             coalesce(sum(c) FILTER (spp = 'TRF'), 0) AS trf FROM h GROUP BY ALL),
fit AS (SELECT nation, regr_intercept(log2(orf), log2(trf)) AS a, regr_slope(log2(orf), log2(trf)) AS b
        FROM p WHERE orf > 0 AND trf > 0 GROUP BY nation HAVING count(*) >= 2),
e AS (SELECT p.*, CASE WHEN pop = 0 AND trf > 0 AND b IS NOT NULL THEN least(trf, 2 ** (a + b * log2(trf))) END AS guess
      FROM p LEFT JOIN fit ON p.nation IS NOT DISTINCT FROM fit.nation)
SELECT nation, year, coalesce(trf - guess, pop) AS pop, coalesce(guess, orf) AS orf, trf, guess IS NOT NULL AS estimated FROM e"""
