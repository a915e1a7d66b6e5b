SELECT id, full_name, email FROM shop_customers WHERE ends_with({{fold email}}, 'example.com')
