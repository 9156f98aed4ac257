WITH spellings AS (
    SELECT nom, pays, trim(regexp_replace(lower(nfc_normalize(nom)), '[_ \t-\r]+', ' ', 'g'), ' ') AS folded,
           count(seq) AS readings
    FROM (SELECT ville AS nom, pays, seq FROM reading_rows
          UNION ALL SELECT ville, pays, NULL FROM city_catalog
          UNION ALL SELECT nom, pays, NULL FROM dim_ville)
    WHERE nom IS NOT NULL
    GROUP BY nom, pays
)
SELECT nom, pays, folded, count(*) OVER (PARTITION BY folded, pays) AS variants, readings,
       first(nom) OVER (PARTITION BY folded, pays ORDER BY readings DESC, nom) AS proposed
FROM spellings
