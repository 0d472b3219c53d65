"""DuckDB SQL implementations of the timetable reports."""

from railtally.functions.rules_sql import (
    CURRENT_SCHEDULE,
    LATEST_PLANS,
    PLANNED_HHMM_COLUMNS,
    parse_date,
    parse_timestamp,
    with_trip_times,
)

LATEST_PLAN = f"""
SELECT p.* EXCLUDE (src_seq), p.src_seq, listings
FROM {LATEST_PLANS} p
JOIN (SELECT run_ymd, trn_no, dptre_stn_nm, count(*) AS listings FROM run_plans GROUP BY ALL)
USING (run_ymd, trn_no, dptre_stn_nm)
"""

PLAN_CLOCKS = f"""
SELECT src_seq, {PLANNED_HHMM_COLUMNS},
       {parse_timestamp("trn_plan_dptre_dt")} AS dep_time, {parse_timestamp("trn_plan_arvl_dt")} AS arr_time
FROM run_plans
"""

TIMETABLE_CHANGES = f"""
WITH plans AS (
    SELECT run_ymd, trn_no, dptre_stn_nm, coalesce(arvl_stn_nm, '') AS terminus, {PLANNED_HHMM_COLUMNS}
    FROM {LATEST_PLANS}),
steps AS (
    SELECT run_ymd AS later, lag(run_ymd) OVER (ORDER BY run_ymd) AS earlier
    FROM (SELECT DISTINCT run_ymd FROM plans) QUALIFY earlier IS NOT NULL),
o AS (SELECT later, plans.* FROM plans JOIN steps ON run_ymd = earlier),
n AS (SELECT later, plans.* FROM plans JOIN steps ON run_ymd = later)
SELECT later AS run_ymd, trn_no, dptre_stn_nm,
       CASE WHEN o.terminus IS NULL THEN 'added' WHEN n.terminus IS NULL THEN 'removed'
            WHEN o.terminus <> n.terminus THEN 'rerouted'
            WHEN o.plan_dep <> n.plan_dep OR o.plan_arr <> n.plan_arr THEN 'retimed'
       END AS change_kind,
       o.terminus AS old_end, o.plan_dep AS old_dep, o.plan_arr AS old_arr,
       n.terminus AS new_end, n.plan_dep AS new_dep, n.plan_arr AS new_arr
FROM o FULL JOIN n USING (later, trn_no, dptre_stn_nm)
WHERE change_kind IS NOT NULL
"""

TIMETABLE_VERSIONS = f"""
WITH listed AS (
    SELECT run_ymd, trn_no, dptre_stn_nm, coalesce(arvl_stn_nm, '') AS arvl_stn_nm, {PLANNED_HHMM_COLUMNS}
    FROM {CURRENT_SCHEDULE} WHERE {parse_date()} IS NOT NULL),
compared AS (
    SELECT *, [arvl_stn_nm, plan_dep, plan_arr] IS DISTINCT FROM
              lag([arvl_stn_nm, plan_dep, plan_arr])
              OVER (PARTITION BY trn_no, dptre_stn_nm ORDER BY run_ymd) AS changed
    FROM listed),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY trn_no, dptre_stn_nm ORDER BY run_ymd)::INT
              AS version_no
    FROM compared)
SELECT trn_no, dptre_stn_nm, version_no, arvl_stn_nm, plan_dep, plan_arr,
       min(run_ymd) AS valid_from,
       lead(min(run_ymd)) OVER (PARTITION BY trn_no, dptre_stn_nm ORDER BY version_no)
           AS valid_until,
       count(*) AS service_days
FROM numbered GROUP BY trn_no, dptre_stn_nm, version_no, arvl_stn_nm, plan_dep, plan_arr
"""

TRAINS_UNDER_WAY = f"""
WITH trips AS (SELECT dep, arr FROM {with_trip_times(LATEST_PLANS)} WHERE arr > dep)
SELECT moment,
       (SELECT count(*) FROM trips WHERE dep = moment) AS departures,
       (SELECT count(*) FROM trips WHERE arr = moment) AS arrivals,
       (SELECT count(*) FROM trips WHERE dep <= moment AND moment < arr) AS under_way
FROM (SELECT dep AS moment FROM trips UNION SELECT arr FROM trips)
"""
