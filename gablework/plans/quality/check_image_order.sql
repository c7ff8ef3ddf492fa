SELECT DISTINCT seq, batch_id, property_id, img_order
FROM incoming_images
WHERE img_order <= 0
