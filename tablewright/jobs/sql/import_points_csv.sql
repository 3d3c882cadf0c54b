SELECT src_row, cell['postal_code'] AS postal_code, cell['city'] AS city, cell['street'] AS street,
       cell['house'] AS house
FROM imported WHERE sheet = 'points'
