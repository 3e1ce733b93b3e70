SELECT * FROM qualified_activity WHERE dt BETWEEN '20181008' AND '20181015'
