-- Write-batch journals and operations per status, with whether the status is final.
SELECT status, count(*) AS journals, sum(coalesce(len(operations), 0)) AS operations,
  status IN ('committed', 'failed', 'rolled_back') AS finished
FROM journals GROUP BY status
