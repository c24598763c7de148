SELECT pay_id, user_id, quota, issued, refunded, quota - issued AS remaining_v1,
       quota - issued + refunded AS remaining_v2, next_seq
FROM {{purchase_usage}}
