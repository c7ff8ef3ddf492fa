SELECT row_number() OVER (ORDER BY fold(username), favorite_id) AS row_no,
       favorite_id, user_id, username, property_id, address, price
FROM favorites JOIN users USING (user_id) JOIN listings USING (property_id)
