SELECT property_id, inquiry_at::DATE AS inquiry_day, count(*) AS inquiry_count,
       count(agent_id) AS with_agent_count, max(inquiry_at) AS last_inquiry_at
FROM inquiries
GROUP BY ALL
