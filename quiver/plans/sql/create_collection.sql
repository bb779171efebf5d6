-- Columns of the created collection, from its declared fields.
SELECT field_name AS column_name, field_id,
       CASE data_type WHEN 'Int64' THEN 'bigint' WHEN 'VarChar' THEN 'string' WHEN 'Double' THEN 'double'
            WHEN 'FloatVector' THEN 'array<float>' WHEN 'BinaryVector' THEN 'binary'
            WHEN 'SparseFloatVector' THEN 'map<bigint,float>' WHEN 'JSON' THEN 'string'
            WHEN 'Array' THEN 'array<' || CASE element_type WHEN 'Int64' THEN 'bigint' WHEN 'VarChar' THEN 'string'
                                                            WHEN 'Double' THEN 'double' END || '>' END AS spark_type,
       is_nullable AS nullable, is_primary
FROM field_specs WHERE collection = 'article_chunks'
