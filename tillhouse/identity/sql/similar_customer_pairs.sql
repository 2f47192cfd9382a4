-- levenshtein() counts bytes, so each character of a pair of names is first replaced by a one-byte stand-in.
WITH
    people AS (
        SELECT
            customer_id, date_of_birth, lower(city) AS city, string_split(lower(customer_name), '') AS letters,
            lower(email) AS email
        FROM ${silver_customers}
        WHERE customer_id != '' AND customer_name != '' AND city != ''
    ),
    pairs AS (
        SELECT a, b, list_distinct(a.letters || b.letters) AS alphabet
        FROM people AS a
        JOIN people AS b ON a.date_of_birth = b.date_of_birth AND a.city = b.city AND a.customer_id < b.customer_id
    )
SELECT
    a.customer_id AS customer_id_a,
    b.customer_id AS customer_id_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')
    )::INTEGER AS name_distance,
    a.email = b.email AS same_email
FROM pairs
WHERE name_distance <= 2
