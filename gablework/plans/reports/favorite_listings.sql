SELECT row_number() OVER (ORDER BY fold(username), favorite_id)::INT AS row_no,
       favorite_id, username, address, price
FROM favorites JOIN users USING (user_id) JOIN listings USING (property_id)
QUALIFY row_no <= 10
