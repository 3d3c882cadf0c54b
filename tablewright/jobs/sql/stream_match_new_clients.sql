SELECT DISTINCT o.feed_id AS order_feed_id, u.feed_id AS user_feed_id, trim(order_no, ' ') AS order_no,
       trim(login, ' ') AS login
FROM order_feed o JOIN user_feed u ON lower(trim(client_name, ' ')) = lower(trim(full_name, ' '))
WHERE lower(trim(role_name, ' ')) = 'авторизированный клиент'
  AND abs(epoch_us(o.exported_at) - epoch_us(u.exported_at)) <= 86400000000
