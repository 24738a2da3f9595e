'^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$'
