SELECT *, replace(ville, ' ', '_') AS slug FROM city_catalog
