from caderneta.cli import main

main()
