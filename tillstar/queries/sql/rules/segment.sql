['High Value', 'Mid Value', 'Low Value'][$cell]
