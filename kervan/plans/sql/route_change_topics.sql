-- Records of the included table's topic, named by the topic's parts.
SELECT DISTINCT topic, "partition", "offset", split_part(topic, '.', 2) AS db, split_part(topic, '.', 3) AS table_name
FROM listing_changes WHERE topic = 'mkt.shop.listings'
