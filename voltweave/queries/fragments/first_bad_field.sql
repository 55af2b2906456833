-- The position of the first field that has text but no value in the struct "typed".
SELECT list_min([
    position
    FOR name, position IN json_keys(to_json(typed))
    IF texts[position] IS NOT NULL AND (to_json(typed) ->> name) IS NULL
])
