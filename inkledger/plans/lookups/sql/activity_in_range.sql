SELECT * FROM activity WHERE dt BETWEEN '20181011' AND '20181015'
