SELECT customer_id, ('0x' || md5('42:' || customer_id)[:8])::BIGINT / 4294967296 AS draw FROM customers
