SELECT * FROM tiered_activity WHERE dt BETWEEN '20181001' AND '20181015'
