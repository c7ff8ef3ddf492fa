SELECT DISTINCT seq, batch_id, username, email
FROM incoming_users
WHERE trim(username, ' ') = '' AND trim(email, ' ') = ''
