"""DuckDB SQL query for the study report's key metrics."""

from halfstar.plans.models_sql import COMPARED, HOLDOUT_TUNED
from halfstar.plans.profiles_sql import HISTOGRAM

PUBLISH_STUDY_REPORT = f"""
WITH {COMPARED}, {HOLDOUT_TUNED}, {HISTOGRAM}
SELECT 'split_rows' AS section, 'train' AS label, count(*)::DOUBLE AS value FROM train
UNION ALL SELECT 'split_rows', 'test', count(*) FROM test
UNION ALL SELECT 'split_rows', 'holdout', count(*) FROM holdout
UNION ALL SELECT 'year_counts', coalesce(movie_year, 'none'), count(*) FROM dev GROUP BY movie_year
UNION ALL SELECT 'histogram', printf('%.1f', center), n FROM bins
UNION ALL SELECT 'inner_curve', printf('%.2f', lam), rmse FROM tuned_curve
UNION ALL SELECT 'comparison', method, rmse FROM comparison
UNION ALL SELECT 'improvement', 'year', ratio FROM comparison WHERE step = 4
UNION ALL SELECT 'outer_curve', printf('%.2f', lam), rmse FROM outer_curve
UNION ALL SELECT 'final', 'lam', max(lam) FROM holdout_tuned
UNION ALL SELECT 'final', 'rmse', max(rmse) FROM holdout_tuned"""
