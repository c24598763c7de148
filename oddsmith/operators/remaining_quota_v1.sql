SELECT pay_id, user_id, prod_id, issued AS used, quota - issued AS remaining, next_seq, pick_mp
FROM {{purchase_usage}}
WHERE pay_id > 53 AND quota - issued > 0
