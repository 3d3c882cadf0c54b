SELECT src_row, cell['role_name'] AS role_name, cell['full_name'] AS full_name, cell['login'] AS login,
       cell['password'] AS password
FROM imported WHERE sheet = 'users'
