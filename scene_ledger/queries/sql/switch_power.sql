WITH phases AS (
    SELECT 'initial' AS phase, variable_name, value FROM global_settings
    UNION ALL
    SELECT 'shutdown', variable_name, if(variable_name = 'power', '"off"', value)
    FROM global_settings
    UNION ALL
    SELECT 'startup', variable_name, if(variable_name = 'power', '"on"', value)
    FROM global_settings
)
SELECT *, trim(value, '"') AS plain_value,
       bool_or(variable_name = 'power' AND trim(value, '"') = 'on')
           OVER (PARTITION BY phase) AS claims_open
FROM phases
