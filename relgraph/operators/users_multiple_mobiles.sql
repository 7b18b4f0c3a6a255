-- Users registered with two or more distinct valid mobiles.
-- uses: edge_custinfo
SELECT userid, count(DISTINCT phone) AS n_mobiles, list_sort(list(DISTINCT phone)) AS mobiles
FROM edge_custinfo WHERE userid IS NOT NULL
GROUP BY userid HAVING count(DISTINCT phone) >= 2
