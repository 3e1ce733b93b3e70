from inkledger.cli import main

main()
