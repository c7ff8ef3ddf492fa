SELECT seq,
       (SELECT coalesce(max(inquiry_id), 0) FROM inquiries) + row_number() OVER (ORDER BY seq)
           AS inquiry_id
FROM (SELECT DISTINCT seq FROM incoming_inquiries)
