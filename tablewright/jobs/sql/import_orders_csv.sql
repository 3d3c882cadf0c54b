SELECT src_row, cell['order_no'] AS order_no, cell['items'] AS items, cell['order_date'] AS order_date,
       cell['delivery_date'] AS delivery_date, cell['pickup_point'] AS pickup_point,
       cell['client_name'] AS client_name, cell['receive_code'] AS receive_code, cell['status'] AS status
FROM imported WHERE sheet = 'orders'
