"""DuckDB SQL implementation of the per-line delay regression."""

from railtally.functions.rules_sql import CURRENT_DELAYS

LINE_DELAY_REGRESSION = f"""
SELECT mrnt_nm, count(*) AS runs,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM (SELECT mrnt_nm, dep_delay AS x, arr_delay AS y FROM {CURRENT_DELAYS})
WHERE mrnt_nm <> '' AND x BETWEEN -360 AND 360 AND y BETWEEN -360 AND 360
GROUP BY mrnt_nm
"""
