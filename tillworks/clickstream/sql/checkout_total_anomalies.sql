-- uses: checkout_gate
SELECT ds, checkout_total, baseline,
       CASE WHEN status = 'alarm' THEN 'alarm'
            WHEN baseline IS NULL THEN 'unknown'
            WHEN checkout_total < baseline / 2 THEN 'low'
            WHEN checkout_total > baseline * 2 THEN 'high'
            ELSE 'normal'
       END AS verdict
FROM (SELECT *, (SELECT median(p.checkout_total)
                 FROM checkout_gate p
                 WHERE p.status = 'merge' AND p.ds BETWEEN g.ds - 7 AND g.ds - 1) AS baseline
      FROM checkout_gate g)
