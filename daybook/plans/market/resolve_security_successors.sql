WITH RECURSIVE walks AS (
    SELECT security_code, security_code AS here, replaced_by AS next, [security_code] AS visited
    FROM security_master
    UNION ALL
    SELECT w.security_code, m.security_code, m.replaced_by, list_append(visited, m.security_code)
    FROM walks w JOIN security_master m ON m.security_code = w.next
    WHERE NOT list_contains(visited, w.next)
),
ends AS (
    SELECT *, CASE WHEN next IS NULL THEN 'resolved'
                   WHEN list_contains(visited, next) THEN 'circular'
                   ELSE 'dangling' END AS status
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY len(visited) DESC) = 1
)
SELECT security_code, CASE WHEN status <> 'circular' THEN here END AS final_code,
       CASE WHEN status <> 'circular' THEN len(visited) - 1 END AS hops, status
FROM ends
