SELECT conv_id, list({role: coalesce(role, ''), text: coalesce(text, '')} ORDER BY turn NULLS FIRST) AS turns
FROM conversations WHERE conv_id IS NOT NULL GROUP BY conv_id
