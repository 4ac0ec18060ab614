SELECT mal_id, total, watching + completed + on_hold + dropped + plan_to_watch AS state_sum,
  total - (watching + completed + on_hold + dropped + plan_to_watch) AS diff
FROM stats
WHERE total IS NOT NULL AND NOT isnan(total) AND watching IS NOT NULL AND NOT isnan(watching)
  AND completed IS NOT NULL AND NOT isnan(completed) AND on_hold IS NOT NULL AND NOT isnan(on_hold)
  AND dropped IS NOT NULL AND NOT isnan(dropped) AND plan_to_watch IS NOT NULL AND NOT isnan(plan_to_watch)
  AND total <> watching + completed + on_hold + dropped + plan_to_watch
