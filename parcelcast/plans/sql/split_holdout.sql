SELECT *, if(('0x' || md5('42:' || txn_id)[1:8])::BIGINT / 4294967296 < 0.2, 'valid', 'train') AS split
FROM transactions_2016
