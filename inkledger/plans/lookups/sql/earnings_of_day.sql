SELECT * FROM earnings WHERE dt = '20181015'
