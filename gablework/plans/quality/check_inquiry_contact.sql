SELECT DISTINCT seq, batch_id, message, phone_number
FROM incoming_inquiries
WHERE trim(concat(message, phone_number), ' ') = ''
