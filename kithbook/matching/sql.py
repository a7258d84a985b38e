"""DuckDB reference queries used by the tests to verify the Spark matching jobs."""

from kithbook.functions.sql import fold_case

DUPLICATE_INTERACTIONS = """
SELECT id, contact_id,
    min(id) OVER (PARTITION BY contact_id, channel, notes, received_at) AS kept_id
FROM interactions QUALIFY id > kept_id
"""

MERGED_CONTACTS = f"""
SELECT min(id) AS contact_id, count(*) - 1 AS removed_contacts,
    min((SELECT min(k.id) FROM customers k WHERE k.contact_id = person.id)) AS customer_id,
    sum((SELECT count(*) FROM interactions i WHERE i.contact_id = person.id))::BIGINT
        AS interaction_count,
    sum((SELECT count(*) FROM leads l WHERE l.contact_id = person.id))::BIGINT AS lead_count,
    sum((SELECT count(*) FROM customer_orders JOIN customers k ON k.id = customer_id
         WHERE k.contact_id = person.id))::BIGINT AS order_count
FROM (SELECT id, {fold_case("email")} AS email_key FROM contacts) person
WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) > 1
"""

CONTACT_GROUPS = f"""
WITH RECURSIVE keyed AS (
    SELECT id, {fold_case("email")} AS email_key, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM contacts
), links (near, far) AS MATERIALIZED (
    SELECT x.id, y.id FROM keyed x JOIN keyed y USING (email_key)
    UNION
    SELECT x.id, y.id FROM keyed x JOIN keyed y USING (digits)
    WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), reachable (contact_id, other) AS (
    SELECT id, id FROM contacts
    UNION
    SELECT contact_id, far FROM reachable JOIN links ON near = other
)
SELECT contact_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""

# DuckDB's built-in edit distance counts bytes, so single code point edits are checked explicitly.
SIMILAR_NAME_PAIRS = f"""
WITH people AS (
    SELECT id, firm, spelling,
        [spelling[:place - 1] || spelling[place + 1:] FOR place IN range(1, length(spelling) + 1)]
            AS shortened
    FROM (SELECT id, {fold_case("company")} AS firm, {fold_case("name")} AS spelling FROM contacts)
)
SELECT x.id AS contact_id, y.id AS other_contact_id,
    (x.spelling <> y.spelling)::INTEGER AS distance
FROM people x JOIN people y ON x.firm = y.firm AND x.id < y.id
WHERE list_contains(x.shortened, y.spelling) OR list_contains(y.shortened, x.spelling)
    OR list_contains([two[1] = two[2] FOR two IN list_zip(x.shortened, y.shortened)], true)
"""
