-- The map's features, with both kinds of geometry as a list of polygons.
SELECT feature_id, feature ->> '$.properties.region' AS region, feature ->> '$.properties.prov' AS prov,
    try_cast(feature ->> '$.properties.psgc' AS BIGINT) AS psgc, feature ->> '$.geometry.type' AS geometry_type,
    CASE geometry_type
        WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
    END AS polygons
FROM (SELECT feature_id, try_cast(feature_json AS JSON) AS feature FROM region_features)
